"""DataFrame patterns that keep jobs balanced and restartable on large, skewed inputs."""
