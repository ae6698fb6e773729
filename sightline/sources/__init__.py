"""Reading and writing tables: the stored sightings, upload ingest, legacy
dumps, the vendor registry, sensor payload documents and the export."""
