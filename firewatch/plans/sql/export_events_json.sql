-- Events read back from the exported JSON lines.
SELECT * FROM fw_events
