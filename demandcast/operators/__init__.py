"""DataFrame-in, DataFrame-out operators of the forecasting dataflow."""
