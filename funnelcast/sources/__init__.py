"""Input schemas, table readers, the CSV exposure scan and mart sinks."""
