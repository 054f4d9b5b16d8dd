-- Eleven series per device.
SELECT host,
       'custom.vfs.dev.' || [
           'read.ops', 'read.merged', 'read.sectors', 'read.ms', 'write.ops', 'write.merged',
           'write.sectors', 'write.ms', 'io.active', 'io.ms', 'weight.io.ms'
       ][field] || '[' || device || ']' AS item_key,
       clock, value
FROM {{disk_readings}}
