"""End-to-end plans: macro regimes, screening, backtest and table loads."""
