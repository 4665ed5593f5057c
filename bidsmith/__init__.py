"""bidsmith: auction-log flattening, feature encoding and bid-price modelling on Spark."""

__version__ = "0.1.0"
