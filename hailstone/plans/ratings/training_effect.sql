WITH gains AS (SELECT trained, late - early AS gain FROM early_late JOIN driver USING (driver_id))
SELECT t.drivers AS trained_drivers, u.drivers AS untrained_drivers,
       t.mean AS trained_gain, u.mean AS untrained_gain, t.mean - u.mean AS effect,
       sqrt(t.spread / t.drivers + u.spread / u.drivers) AS standard_error
FROM (SELECT count(gain), avg(gain), var_samp(gain) FROM gains WHERE trained)
         t(drivers, mean, spread),
     (SELECT count(gain), avg(gain), var_samp(gain) FROM gains WHERE NOT trained)
         u(drivers, mean, spread)
