"""DataFrame-to-DataFrame jobs: extraction, routing, merging, signals and checks."""
