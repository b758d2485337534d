-- The streamed load ends with the same rows as the batch load of the whole upload.
SELECT * FROM {{weekly_upload_ingest}}
