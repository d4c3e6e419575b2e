"""Landing tables, event generation, disorder and stream replay."""
