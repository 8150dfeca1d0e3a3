SELECT entity, year, month, avg_reading, min_reading, max_reading FROM monthly
