"""Views, exploratory summaries, dashboard tables and time series."""
