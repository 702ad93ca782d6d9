"""End-to-end jobs: each reads its input paths, combines operators and publishes an output folder."""
