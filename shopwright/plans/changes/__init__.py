"""Jobs that modify the shop tables. Each job commits all of its writes as one new version.

A job continues from the latest version in `target`, or starts from the tables in `source` if no
version exists. Incoming rows are read from the `feeds` directory, which defaults to `source`.
"""
