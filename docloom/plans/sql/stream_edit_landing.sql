SELECT DISTINCT *, make_timestamp(epoch_us(committed_at))::DATE AS commit_date FROM catalog_edits
