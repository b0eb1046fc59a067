"""End-to-end batch jobs: the full refresh and incremental merges into the lake."""
