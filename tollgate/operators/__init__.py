"""DataFrame-to-DataFrame operators; stateless ones serve batch and streams alike."""
