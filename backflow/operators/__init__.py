"""DataFrame transformations that are independent of where tables are stored.

Most are lazy and only build a query plan. Those that iterate or need the size of an intermediate
result eagerly materialize it to the shared scratch space.
"""
