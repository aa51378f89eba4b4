"""Charts, indicators and risk metrics computed from the latest version of each candle."""
