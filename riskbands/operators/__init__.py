"""Table operators: current quotes, returns, allocation, scenarios, resampling."""
