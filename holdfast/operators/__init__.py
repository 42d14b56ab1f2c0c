"""DataFrame-to-DataFrame transformations. They are independent of storage paths and take dates as arguments."""
