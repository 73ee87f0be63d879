"""Text indexes built by a single task over a bounded shard. Queries are vectorized over arrays of inputs."""
