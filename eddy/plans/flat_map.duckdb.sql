-- Cart rows once, buy rows twice.
SELECT u.* FROM user_behavior u, range(0, 2) t(i)
WHERE u.behavior = 'cart' AND i = 0 OR u.behavior = 'buy'
