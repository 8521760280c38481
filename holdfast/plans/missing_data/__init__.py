"""Missing-data jobs for the customer extract and manually entered intake forms."""
