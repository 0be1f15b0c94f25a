"""Declared schemas, table readers and parsers of the cost export inputs."""
