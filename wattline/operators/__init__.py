"""DataFrame transformations.

Most are lazy. The few that read an intermediate result twice materialize it eagerly.
"""
