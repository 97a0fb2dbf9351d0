"""End-to-end jobs: the batch threat pipeline, the frame-tagging job and the
named queries, each a function of (spark, input folder)."""
