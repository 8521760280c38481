"""The jobs. Each takes a session and a data folder and returns its result as a DataFrame.

Jobs that write also take `output_dir`, the root of their workspace. Where SQL can state a job's result, a `.sql`
file in the same folder does so in DuckDB's dialect, and the tests hold the job to it.
"""
