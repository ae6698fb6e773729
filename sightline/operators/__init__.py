"""DataFrame operators over sightings: filters, enrichment, reports, device
series, scans and motion classification. Each takes and returns DataFrames;
the ``.sql`` files beside them state the same results for DuckDB, as oracles
for the tests."""
