-- Item keys and names with their macros filled in.
SELECT itemid, host,
       item_key.replace('{HOST.NAME}', host).replace('{HOST.IP}', coalesce(ip, '{HOST.IP}'))
           AS rendered_key,
       name.replace('{HOST.NAME}', host).replace('{HOST.IP}', coalesce(ip, '{HOST.IP}'))
           .replace('$1', regexp_extract(rendered_key, '\[([^,\]]*)', 1)) AS label
FROM {{registered_items}}
