SELECT town AS code, population FROM census
