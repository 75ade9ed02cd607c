SELECT *, (SELECT max(last_update_at) FROM (${dated_documents})) AS saved_cursor FROM (${loadable_documents})
