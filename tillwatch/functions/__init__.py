"""Row-level expression builders. Most return SQL strings, which are cheap to compose over dozens of columns."""
