SELECT entity, code FROM typed
