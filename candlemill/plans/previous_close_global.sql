SELECT date, company, previous_close FROM ($global_lag_metrics)
