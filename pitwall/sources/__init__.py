"""Feed schemas, readers, landing writers and table/view sinks."""
