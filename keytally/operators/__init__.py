"""DataFrame-to-DataFrame transformations.

Most are lazy. Those that reuse an intermediate result eagerly materialize it to scratch storage.
"""
