"""Jobs that evaluate model predictions against known customer outcomes."""
