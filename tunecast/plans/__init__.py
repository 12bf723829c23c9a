"""Jobs over a folder of raw tables and the artefacts they share."""
