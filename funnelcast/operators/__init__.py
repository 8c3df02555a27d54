"""DataFrame -> DataFrame building blocks of the funnel and experiment analyses."""
