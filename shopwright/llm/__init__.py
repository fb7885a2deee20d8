"""Preprocessing of text, chats and embeddings for language model training.

Each operator takes DataFrames and returns a DataFrame, and `queries` applies the operators to a
directory of tables. The rest of the library does not depend on this package.

Conventions shared by all operators:

- Words are delimited by spaces and U+0009 to U+000D. Lines are delimited by line feeds.
- Row-wise operators preserve all rows and columns, including duplicate rows. An added column
  overwrites any existing column with the same name.
- Operators that compare rows use the id as the key. Rows with a null id are dropped, since results
  cannot reference them, and duplicate ids resolve to the row whose content sorts highest.
- Empty input produces an empty result with the usual schema.
"""
