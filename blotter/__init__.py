"""blotter: load raw incident extracts into validated tables and build nested
incident documents, with every step a Spark DataFrame job."""

__version__ = "0.1.0"
