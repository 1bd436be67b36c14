SELECT driver_id, early, late FROM early_late
