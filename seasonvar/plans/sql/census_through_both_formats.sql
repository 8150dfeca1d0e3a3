SELECT unnest(['parquet', 'csv']) AS file_format, town AS code, population FROM census
