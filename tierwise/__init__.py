"""Customer-value analytics on PySpark: RFM scores, segments, churn and spending trends."""

from tierwise.config import ClusterConfig, RfmConfig

__all__ = ["ClusterConfig", "RfmConfig"]
