"""Analytics reports on the rankings. Most build on ``operators.figures.get_latest_figures``."""
