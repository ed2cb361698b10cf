-- with: odd_roles
SELECT * FROM odd_roles
