"""DataFrame-to-DataFrame operators; ``plans`` and ``streaming`` connect them to storage."""
