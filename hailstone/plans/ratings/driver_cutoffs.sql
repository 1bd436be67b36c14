SELECT driver_id, cutoff FROM early_period
