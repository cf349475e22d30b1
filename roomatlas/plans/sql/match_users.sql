SELECT s.seq, u.cc FROM signups s JOIN app_users u
ON lower(rtrim(s.email)) = lower(rtrim(u.email)) AND lower(rtrim(s.celular)) = lower(rtrim(u.celular))
