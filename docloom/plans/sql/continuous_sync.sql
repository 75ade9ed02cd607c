WITH merged AS MATERIALIZED (${merge_source_edits})
SELECT * FROM (WITH ${edited_tables} ${loadable_documents})
