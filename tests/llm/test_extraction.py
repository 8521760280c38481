"""Test wrapper inference and main-text extraction on synthetic sites with known article text."""

import html
import random
import re
from functools import reduce

import pytest
from pyspark.sql.functions import lit

from holdfast.llm.article import main_text
from holdfast.llm.extraction import extract_main_text, infer_wrappers
from holdfast.llm.queries import main_texts
from holdfast.llm.wrappers import Term, generalise, page_wrapper
from holdfast.sources.inputs import create_small_df
from tests.llm.corpus import random_words
from tests.support import assert_rows_equal, read_arrow

# Maps each layout to (page template, comment template). Each {noise} is replaced with text that varies per page.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav><a href=/>{noise}</a></nav><main><article><header><h1>{title}</h1>"
        "<p>By {noise}</p></header>{body}<aside>{noise}</aside><form><label>{noise}</label></form></article>"
        "<section id=comments>{comments}</section></main><footer>{noise}</footer>",
        "<article><p>{}</p></article>",
    ),
    "named": (
        "<body class=has-sidebar><div class='page with-sidebar'><div id=cookie-notice>{noise}</div><div class=post>"
        "<h1>{title}</h1><div class=entry>{body}<div class='ad ad-300'>{noise}</div></div></div>"
        "<div class=sidebar><p>{noise}</div><ol class=comment-list>{comments}</ol></div>",
        "<li><p>{}",
    ),
    "obscure": (
        "<div class=qa><ul><li><a href=1>{noise}</a><li><a href=2>{noise}</a></ul></div><div class=qb><div class=qc>"
        "<h1>{title}</h1>{body}<div class=qd>All our stories are free to read.</div></div>"
        "<div class=qe>{comments}</div></div><div class=qf><p>"
        + "Terms and conditions apply. " * 80
        + "</p></div>",
        "<div class=qg><b>reader</b><p>{}</p></div>",
    ),
    "bare": (
        "<table><tr><td><a href=/>{noise}</a><td><div><h1>{title}</h1>{body}</div><td><div>{noise}</div></table>"
        "<div>Printed on recycled electrons</div>",
        "",
    ),
    "one_form": (
        "<form><div class=menu>{noise}</div><div><h1>{title}</h1>{body}</div></form>",
        "",
    ),
    "camel_case": (
        "<div id=topNav>{noise}</div><div id=mainContent><h1>{title}</h1>{body}<div class=adSlot>{noise}</div>"
        "<div class=userComments>{comments}</div></div><div id=pageFooter>{noise}</div>",
        "<div><p>{}</p></div>",
    ),
    "blog": (
        "<article class='post category-social tag-search'><header><h1>{title}</h1></header><div>{body}</div></article>"
        "<div id=comments>{comments}</div>",
        "<article><p>{}</p></article>",
    ),
    "no_h1": (
        "<div class=has-sidebar><div><h2>{title}</h2>{body}</div><div class=sidebar>{noise}</div></div>",
        "",
    ),
    "post_header": (
        "<div><div class=post-header><h1>{title}</h1>{noise}</div><div>{body}</div></div>",
        "",
    ),
    "main_header": (
        "<header><h1>{noise}</h1></header><main><header><h1>{title}</h1></header>{body}</main>",
        "",
    ),
    "nested_comments": (
        "<article><h1>{title}</h1>{body}<section>{comments}</section>",
        "<article><p>{}</article>",
    ),
    "nested_body": ("<article><h1>{title}</h1><article>{body}</article></article>", ""),
    "signed_comments": (
        "<div class=xa><h1>{title}</h1>{body}<div class=xb><h3>What readers say</h3>{comments}</div></div>",
        "<div class=xc><div class=xd>reader</div><p>{}</p></div>",
    ),
    "flat_comments": (
        "<div><h1>{title}</h1>{body}<h3>12 Comments</h3>{comments}</div>",
        "<h4>reader</h4><p>{}",
    ),
    "teasers": (
        "<main><article><h1>{title}</h1>{body}</article>{comments}</main>",
        "<article><p>{}</p></article>",
    ),
    "rows": (
        "<table><tr><td>{noise}<tr><td><h1>{title}</h1>{body}</td><tr><td>{comments}</table>",
        "<p>{}</p>",
    ),
}


def generate_page(rng, layout):
    def generate_text(min_words, max_words):
        return " ".join(random_words(rng, rng.randint(min_words, max_words)))

    title = generate_text(3, 8)
    blocks = [generate_text(20, 90) for _ in range(rng.randint(1, 8))]
    block_templates = [
        "<p>{}</p>",
        "<p>{}",
        "<p><em>{}</em></p>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    body = "".join(
        rng.choice(block_templates[: 3 + 3 * index]).format(block)
        for index, block in enumerate(blocks)
    )
    page_template, comment_template = LAYOUTS[layout]
    comments = "".join(
        comment_template.format(generate_text(10, 60))
        for _ in range(rng.randint(0, 12))
    )
    page = re.sub("{noise}", lambda _: generate_text(2, 12), page_template).format(
        title=title, body=body, comments=comments
    )
    return page, "\n\n".join([title, *blocks])


def alone(page: str) -> str:
    wrapper = page_wrapper(page.encode(), keep_texts=True)
    return main_text(wrapper, wrapper)


def encode_as_letters(number: int) -> str:
    return "".join(chr(ord("k") + int(digit)) for digit in str(number))


def make_boilerplate_divs(class_prefix: str, n_divs: int) -> str:
    return "".join(
        f"<div class={class_prefix}{encode_as_letters(index)}>Fixed line {index}</div>"
        for index in range(n_divs)
    )


def generate_restyled_page(rng, style: int, n_boxes: int = 0):
    """Generate an `obscure` layout page with style-specific class names, preceded by `n_boxes` boilerplate divs."""
    page, article = generate_page(rng, "obscure")
    return (make_boilerplate_divs("qz", n_boxes) + page).replace(
        "class=q", f"class={encode_as_letters(style)}-q"
    ), article


def create_single_host_df(spark, pages):
    rows = [(f"http://one.test/{n}", *page) for n, page in enumerate(pages)]
    return create_small_df(
        spark, rows, "url string, html string, article string"
    ).repartition(3)


def find_mismatched_urls(pages_df, wrappers_df=None) -> list[str]:
    extracted_rows = extract_main_text(pages_df, wrappers_df).collect()
    assert len(extracted_rows) == pages_df.count()
    return [row.url for row in extracted_rows if row.text != row.article]


def test_generalises_mismatches_to_slots_optionals_and_repetitions():
    pages = [
        "<h1>Shop</h1><div>a</div><dl><dt>b<dd>c</dl>",
        "<h1>Shop</h1><p>Sale</p><div>d</div><div>e</div><dl><dt>f<dd>g<dt>h<dd>i</dl>",
    ]
    wrapper = reduce(generalise, [page_wrapper(page.encode()) for page in pages])
    expected = (
        "<h1>#fixed</>(<p>#fixed</>)?(<div>#text</>)+<dl>(<dt>#text</><dd>#text</>)+</>"
    )
    assert Term.from_json(wrapper.to_json()).expression() == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\tb&nbsp;&amp;lt; &#x41;&copy;<P>c<b>d</b><br>e",
            "a b &lt; A\xa9\n\ncd e",
        ),
        (
            "<p title='a>b'>1 < 2<script>x='</p>'</script><!-- <p>no --> ok<style>p{}</style>",
            "1 < 2 ok",
        ),
        (
            "<article><p>a<button>Like <i>it</i></button> b<span hidden>c<span>d</span>e</span> f</article>g",
            "a b f",
        ),
        ("<title>no</title>plain text</div></p>", "plain text"),
        ("<p>cut off<a href='", "cut off"),
        ("<nav>menu</nav><footer>foot</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(8),
)
def test_parses_html_like_a_browser(page, text):
    assert alone(page) == text


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<h1>t</h1><p>a<h2>Related links</h2><p>x<h3>y</h3><h2>b</h2><p>c", "t|a|b|c"),
        (
            "<h1>Comments</h1><p>a<h2>Comments on the draft</h2><p>b",
            "Comments|a|Comments on the draft|b",
        ),
        ("<table><tr><td><h3>Kommentare (2)</h3><p>x<td><p>a", "a"),
        (
            "<article><h1>t</h1><p>aaa" + "<div class=part><h2>b</h2><p>c</div>" * 2,
            "t|aaa|b|c|b|c",
        ),
        ("<article><h1>t</h1><p>a<article><p>quoted</article><p>b", "t|a|quoted|b"),
        (
            "<div class=a><h1>t</h1><p>by<p>on</div><div class=b><p>" + "long" * 50,
            "t|" + "long" * 50,
        ),
    ],
    ids=range(6),
)
def test_preserves_article_text_in_ambiguous_markup(page, blocks):
    assert alone(page).split("\n\n") == blocks.split("|")


def test_extracts_articles_from_every_layout(spark, no_broadcasts):
    rng = random.Random(0)
    sites = [(layout, layout) for layout in LAYOUTS] + [
        ("mixed", layout) for layout in ("semantic", "named", "obscure")
    ]
    rows = [
        (f"http://{host}.test/{n}", *generate_page(rng, layout))
        for host, layout in sites
        for n in range(40)
    ]
    pages_df = create_small_df(
        spark, rows, "url string, html string, article string"
    ).repartition(5)
    extracted_rows = extract_main_text(pages_df).collect()
    assert len(extracted_rows) == len(rows)
    assert [row.url for row in extracted_rows if row.text != row.article] == []


@pytest.mark.parametrize(("styles", "n_boxes"), [(8, 75), (1, 600)])
def test_large_host_wrappers_retain_all_terms(spark, styles, n_boxes):
    rng = random.Random(2)
    pages_df = create_single_host_df(
        spark,
        [
            generate_restyled_page(rng, style, n_boxes)
            for style in range(styles)
            for _ in range(20)
        ],
    )
    wrappers_df = infer_wrappers(pages_df)
    assert find_mismatched_urls(pages_df, wrappers_df) == []
    term_counts = [
        len(list(Term.from_json(row.wrapper).walk())) for row in wrappers_df.collect()
    ]
    assert len(term_counts) == styles and sum(term_counts) > 1000


def test_removes_host_boilerplate_from_single_page_layouts(spark):
    rng = random.Random(3)
    titles = [" ".join(random_words(rng, 5)) for _ in range(6)]
    page_template = (
        "<div class={}><h2>{}</h2><p>short</div><div class=qf><p>"
        + "Terms apply. " * 80
        + "</div>"
    )
    pages = [
        (page_template.format(encode_as_letters(n), title), f"{title}\n\nshort")
        for n, title in enumerate(titles)
    ]
    assert alone(pages[0][0]) != pages[0][1]
    assert find_mismatched_urls(create_single_host_df(spark, pages)) == []


def test_excludes_menus_and_footers_from_wrapper_and_main_text(spark):
    rng = random.Random(4)
    boilerplate = "".join(
        f"<{tag}>{make_boilerplate_divs('qz', 200)}</{tag}>"
        for tag in ("nav", "aside", "footer")
    )
    base_pages = [generate_page(rng, "one_form") for _ in range(10)]
    pages_df = create_single_host_df(
        spark, [(boilerplate + page, article) for page, article in base_pages]
    )
    wrappers_df = infer_wrappers(pages_df)
    assert find_mismatched_urls(pages_df, wrappers_df) == []
    assert "div.qz" not in wrappers_df.first().wrapper


def test_detects_boilerplate_on_host_with_more_than_ten_layouts(spark):
    rng = random.Random(5)
    assert (
        find_mismatched_urls(
            create_single_host_df(
                spark,
                [generate_page(rng, layout) for layout in LAYOUTS for _ in range(40)],
            )
        )
        == []
    )


def count_extraction_errors(pages) -> int:
    wrapper = reduce(generalise, [page_wrapper(page.encode()) for page, _ in pages])
    return sum(
        main_text(page_wrapper(page.encode(), keep_texts=True), wrapper) != article
        for page, article in pages
    )


@pytest.mark.parametrize(
    "opening",
    ["<div class={style}><h1>{title}</h1>", "<h1>{title}</h1><div class={style}>"],
)
def test_boilerplate_frequency_is_measured_per_layout(opening):
    page_template = opening + "<p>{body}</p><div class=qd>Free to read.</div></div>"
    page_fields = [
        {"style": encode_as_letters(n // 5), "title": f"t{n}", "body": f"body{n}" * 30}
        for n in range(60)
    ]
    assert (
        count_extraction_errors(
            [
                (page_template.format(**fields), "{title}\n\n{body}".format(**fields))
                for fields in page_fields
            ]
        )
        == 0
    )


@pytest.mark.parametrize("style", ["usual", "special"])
def test_near_duplicate_articles_are_not_treated_as_boilerplate(style):
    pages = [
        (f"<div class=usual><h1>t{n}</h1><p>body{n}</div>", f"t{n}\n\nbody{n}")
        for n in range(40)
    ]
    duplicate_html = f"<div class={style}><h1>t</h1><p>body</p><pre>quoted</pre></div>"
    assert (
        count_extraction_errors(
            pages
            + [
                (f"{duplicate_html}<footer>{n}", "t\n\nbody\n\nquoted")
                for n in range(3)
            ]
        )
        == 0
    )


@pytest.mark.parametrize("n_blocks", [50, 150])
def test_mixed_siblings_are_aligned_at_any_length(n_blocks):
    rng = random.Random(6)
    block_templates = rng.choices(
        ["<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</ul>", "<pre>{}</pre>"], k=n_blocks
    )

    def generate_long_page(body_prefix: str) -> tuple[bytes, str]:
        title, *blocks = (" ".join(random_words(rng, 12)) for _ in range(n_blocks + 1))
        body = "".join(
            template.format(block) + "<div>Story continues below.</div>"
            for template, block in zip(block_templates, blocks)
        )
        return (
            f"<article><h1>{title}</h1>{body_prefix}{body}</article>".encode(),
            "\n\n".join([title, *blocks]),
        )

    wrapper = reduce(
        generalise, [page_wrapper(generate_long_page("")[0]) for _ in range(4)]
    )
    page, article = generate_long_page("<div class=ad>Buy now</div>")
    assert main_text(page_wrapper(page, keep_texts=True), wrapper) == article


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    blocks = random_words(random.Random(1), 30_000)
    rows = [
        (None, None, ""),
        ("x://a/", "", ""),
        (None, "<p>lost", "lost"),
        *[("x://copies/", "<p>same", "same")] * 9,
    ]
    rows += [("x://a/", "<article><p>" + "<p>".join(blocks), "\n\n".join(blocks))]
    rows += [
        ("x://near/", f"<article><p>same</article><footer>{n}", "same")
        for n in range(9)
    ]
    colliding_columns = dict.fromkeys(["text", "host_0", "wrapper"], lit("mine"))
    pages_df = create_small_df(
        spark, rows, "url string, html string, article string"
    ).withColumns(colliding_columns)
    for wrappers_df in (None, infer_wrappers(pages_df.limit(0))):
        assert_rows_equal(
            extract_main_text(pages_df, wrappers_df),
            [(*row, row[2], "mine", "mine") for row in rows],
        )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_main_texts_returns_blocks_of_each_article_element(spark, supplied_tables):
    expected = []
    for page in read_arrow(supplied_tables, "pages").to_pylist():
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(main_texts(spark, supplied_tables), expected)
