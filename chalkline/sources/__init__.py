"""Readers that parse saved files or API responses into rows and report rejected inputs."""
