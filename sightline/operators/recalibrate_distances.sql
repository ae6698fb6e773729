-- Path-loss distance calibrated at -60 dBm, exponent 2.
SELECT id, pow(10.0, (-60.0 - rssi) / 20.0) AS distance FROM sightings
