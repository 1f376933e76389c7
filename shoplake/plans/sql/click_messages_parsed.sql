SELECT message_id, eventid, userid, url, event_timestamp, action FROM {{parsed_messages}}
