-- The default filter: channel tn01 and status 1.
SELECT id, channel, rootorgid, status, isdeleted FROM user_accounts WHERE channel = 'tn01' AND status = 1
