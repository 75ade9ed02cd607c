"""Writers for the document target, saved cursors, published tables, bulk files and the search server."""
