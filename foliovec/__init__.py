"""Turn PDFs and images into page embeddings on Spark, then store, audit and search them."""

__version__ = "0.1.0"
