"""Serializable model for scoring new rows: unit conversion, scaler and cluster centers."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame

from skytypes.operators.conversion import Conversion
from skytypes.operators.kmeans.assign import with_nearest
from skytypes.operators.scaling import Scaler
from skytypes.operators.vectors import usable_rows

NO_CONVERSION = Conversion(columns=())


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Standardized cluster centers and the preprocessing steps that standardize raw rows."""

    scaler: Scaler
    centers: np.ndarray
    conversion: Conversion = NO_CONVERSION

    def __post_init__(self) -> None:
        if self.centers.shape[1:] != (len(self.scaler.columns),):
            raise ValueError(
                f"every center must have one value for each of {self.scaler.columns}"
            )

    def standardize(self, df: DataFrame) -> DataFrame:
        """Return valid rows with standardized vectors. Raises if a feature column is missing."""
        return self.scaler.transform(
            self.conversion.apply(usable_rows(df, self.scaler.columns))
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Return valid rows with their feature vectors, ``cluster_no`` and ``dist_sq``."""
        return with_nearest(self.standardize(df), self.centers)

    def to_dict(self) -> dict:
        """Convert the model to a JSON-serializable dict. Doubles round-trip exactly in JSON."""
        return {
            "scaler": asdict(self.scaler),
            "centers": self.centers.tolist(),
            "conversion": asdict(self.conversion),
            "unit_factor": self.conversion.factor if self.conversion.names else 1.0,
        }

    @classmethod
    def from_dict(cls, data: dict) -> "ClusterModel":
        scaler = Scaler(**data["scaler"])
        centers = np.reshape(data["centers"], (-1, len(scaler.columns)))
        return cls(scaler, centers, Conversion(**data["conversion"]))
