"""Training, scoring and top-k search for the site-entity affinity model."""
