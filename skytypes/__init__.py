"""Select, clean, convert, standardize and cluster weather-station readings on Spark.

This package exports the individual pipeline steps for use on any DataFrame. Prebuilt jobs are in
:mod:`skytypes.plans` and :mod:`skytypes.streaming`.
"""

from skytypes.operators.cleaning import drop_incomplete
from skytypes.operators.conversion import Conversion
from skytypes.operators.kmeans.assign import with_nearest
from skytypes.operators.kmeans.fit import KMeansSettings, cluster_vectors
from skytypes.operators.kmeans.lloyd import Clustering
from skytypes.operators.kmeans.model import ClusterModel
from skytypes.operators.scaling import Scaler
from skytypes.operators.vectors import assemble, usable_rows
from skytypes.reporting import collect_figures
from skytypes.sources.tables import Catalog, Files
from skytypes.storage.journal import Journal

__version__ = "0.1.0"

__all__ = [
    "Catalog",
    "ClusterModel",
    "Clustering",
    "Conversion",
    "Files",
    "Journal",
    "KMeansSettings",
    "Scaler",
    "assemble",
    "cluster_vectors",
    "collect_figures",
    "drop_incomplete",
    "usable_rows",
    "with_nearest",
]
