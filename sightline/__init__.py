"""sightline: Bluetooth Low Energy sighting analytics on Apache Spark.

Sensors scan for BLE devices and upload what they see. This package ingests
those uploads, keeps the sightings fact table, enriches it (pseudonymous
device keys, names, vendors, experiment environments, distance), reports
signal strength and presence over time, groups sightings into scans and
presence sessions, and classifies devices as moving or stationary.

Every operator is a plain function from DataFrames to a DataFrame, built
from Spark SQL expressions so that Catalyst can prune, push down and
code-generate the plan. Job functions in ``sightline.plans`` read a folder
of Parquet tables, run one operator chain and, where the job produces a
table, write it under the session's shared checkpoint folder.
"""

__version__ = "0.1.0"
