"""The analyses, each a function of DataFrames that returns a DataFrame.

``loyalty``   spend, favourites, membership behaviour and reward points
``delivery``  volume, customisation, demand by time, delivery outcome and drivers
``tables``    typing of raw inbox lines, and key, width and reference audits
``approx``    sketch-based estimates: distinct counts, quantiles, heavy hitters
``bundles``   products bought together, as connected components
``sessions``  ordering sessions per customer
``lateness``  order lines that arrive behind the event-time watermark

Each module keeps a DuckDB statement of each exact analysis beside it (``*_SQL``).
"""
