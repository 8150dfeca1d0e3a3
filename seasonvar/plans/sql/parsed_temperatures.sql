SELECT temperature AS text, reading FROM typed
