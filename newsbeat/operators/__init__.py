"""DataFrame -> DataFrame operators of the ingest, train and process programs."""
