"""Models that consume the rolling facility features."""
