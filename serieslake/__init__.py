"""serieslake: catalogued, versioned datasets as Spark DataFrame jobs.

The library reads dated series of payload files by latest version, date
range or label; validates schemas and checksums; keeps file mirrors in sync
by comparing manifests; cleans, searches and bulk-updates catalog metadata;
answers dataset and attribute lineage questions; processes a stream of
change notifications; and runs nearest-neighbour search over embeddings.

Every job is a function from DataFrames (or a folder of Parquet tables) to a
lazy DataFrame, so Catalyst plans the whole pipeline and nothing is pulled
through the driver.
"""

from serieslake.session import build_session, checkpoint_root, scratch_dir
from serieslake.tables import Tables

__all__ = ["Tables", "build_session", "checkpoint_root", "scratch_dir"]
