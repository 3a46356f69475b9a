"""ETL jobs for ingestion, staging and warehouse loads, including their incremental variants."""
